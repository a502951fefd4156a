"""Jobs: each reads the input tables under a base folder and returns a DataFrame.

Every job is a function ``job(spark, base_dir)``.  The SQL file next to a
job states the same result in plain SQL over the same tables; the tests
compare the two.
"""
