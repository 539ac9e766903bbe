"""Read and write web archives in the WARC format (ISO 28500).

Tasks access archives through ``pyarrow.fs``, so the folder must be accessible that way from every
executor: a shared mount, HDFS, S3, or another store that Arrow supports.
"""
