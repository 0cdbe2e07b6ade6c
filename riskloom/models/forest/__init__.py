"""A random forest for sparse feature vectors of any dimension.

MLlib's random forest densifies every row, using four bytes per vocabulary term, and keeps all nodes
in one process. This implementation keeps rows sparse and stores the fitted forest as a table.

``training``, ``crowns`` and ``branches`` contain the Spark training jobs, ``model`` the scoring jobs, and
``trees`` the numerical routines that run inside their tasks. ``growth`` defines the hyperparameters.
"""
