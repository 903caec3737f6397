"""Spark batch and streaming analytics for an NFT marketplace ledger.

Every module has two layers. Transformations take and return DataFrames and publish no output.
Jobs take ``(spark, data_dir, ...)``, read the input tables under ``data_dir``, write their
outputs under ``out_dir`` and return the result as a DataFrame.
"""

__version__ = "0.1.0"
