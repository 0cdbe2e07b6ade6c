"""Read and write uncompressed TFRecord files of ``Example`` messages in Spark tasks."""
