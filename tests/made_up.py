"""Small synthetic datasets for tests. All people, loans and apps are fictional."""

import math

import numpy as np
from riskloom.models.network.weights import Architecture, init_weights

ROW_SCHEMA = "uid string, biz_date string, train_test string, label long, label2 long, label_wgt long, label2_wgt long"
LOAN_SCHEMA = f"{ROW_SCHEMA}, debt double, inquiries int, outside string, policy int"
PACKED_SCHEMA = f"{ROW_SCHEMA}, f_str string, f_nan_str string, f_qcut_str string"
EXAMPLE_SCHEMA = (
    f"{ROW_SCHEMA}, f array<double>, f_nan array<double>, f_qcut array<double>"
)
USER_SCHEMA = "user_id long, applist string, credit_risk string"
FEATURES = ["debt", "inquiries", "outside", "policy"]

SMALL_NETWORK = Architecture(
    deep=(6, 5, 4), embedding=3, heads=2, head_width=2, tower=(16, 8)
)

EDGE_CASE_LOANS = [
    ("twice", "2024-01-05", "train", 1, 1, 1, 1, 0.5, 1, " 2e0 ", 7),
    ("twice", "2024-01-05", "train", 1, 1, 1, 1, 0.5, 1, " 2e0 ", 7),
    ("twice", "2024-01-05", "testB", 0, 0, 0, 5, math.nan, None, "N/A", 7),
    ("open", "2024-02-01", "train", None, -1, 1, 1, math.inf, 0, "1,250.00", 7),
    ("weightless", "2024-02-01", "testA", 0, 1, -1, None, None, 2, "1e999", 7),
    ("", "not a date", None, 0, 0, 1, 1, -0.0, 3, None, 7),
    ("ünï", "2024-03-01", "Train ", 1, 0, 2, 2, 1.0, 0, "", 7),
]


def loans(count, seed=0):
    """Generate four months of loan applications with labels correlated with debt and inquiries, plus edge cases."""
    rng, rows = np.random.default_rng(seed), []
    for i in range(count):
        month = 1 + i % 4
        debt = round(rng.normal(), 3)
        inquiries = int(rng.poisson(2))
        split = "testB" if month == 4 else "testA" if rng.random() < 0.2 else "train"
        labels = (
            (2 * debt + 0.5 * inquiries > rng.logistic([2, 1])).astype(int).tolist()
        )
        features = (debt, inquiries, f"{rng.normal():.2f}", 7)
        rows.append(
            (
                f"u{i}",
                f"2024-{month:02d}-{1 + i % 27:02d}",
                split,
                *labels,
                1,
                2,
                *features,
            )
        )
    return rows + EDGE_CASE_LOANS


def examples(count, seed=0):
    """Generate model inputs with three features. Both labels are correlated with the first feature."""
    rng, rows = np.random.default_rng(seed), []
    for i in range(count):
        f = rng.normal(size=3).round(3)
        f_nan = rng.integers(0, 2, 3) * 1.0
        f_qcut = rng.normal(size=3).round(1)
        labels = (3 * f[0] > rng.logistic(size=2)).astype(int).tolist()
        feature_arrays = (f.tolist(), f_nan.tolist(), f_qcut.tolist())
        rows.append(
            (f"u{i}", "2024-01-01", "train", *labels, i % 3, 1, *feature_arrays)
        )
    return rows


def packed(example):
    return (*example[:7], *("#DD#".join(map(str, array)) for array in example[7:]))


def build_input_matrix(rows):
    return np.array([[*row[7], *row[8], *row[9]] for row in rows])


def weights(features=3, architecture=SMALL_NETWORK):
    """Return network weights with added noise, so no tensor keeps a constant initial value."""
    rng = np.random.default_rng(1)
    initial_weights = init_weights(architecture, features, seed=1)
    return {
        name: (tensor + rng.uniform(-0.4, 0.4, tensor.shape)).astype(np.float32)
        for name, tensor in initial_weights.items()
    }


def users(count, seed=0):
    """Generate user app lists in which borrowing apps correlate with high credit risk, plus edge cases."""
    rng, rows = np.random.default_rng(seed), []
    for user_id in range(count):
        risk = "high" if rng.random() < 0.35 else "low"
        predictive_apps = [
            f"{'Borrow' if risk == 'high' else 'Save'}{app}"
            for app in rng.integers(0, 6, 2)
        ]
        apps = [
            "Chat",
            *(f"game{app}" for app in rng.integers(0, 60, 5)),
            *predictive_apps[: rng.choice([0, 1, 2, 2, 2, 2])],
        ]
        rows.append((user_id, " ".join(apps), risk))
    return rows + [
        (-1, None, "low"),
        (-2, "", None),
        (-3, "? ! x", "High "),
        (-4, "chat CHAT\tПочта 邮件", None),
    ]
