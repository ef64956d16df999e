"""Business reports.

Each report consists of a DataFrame transformation and a job with the signature
``job(spark, source, load_date)`` that reads the input tables and applies it.
"""
