"""Batch jobs, organised into one package per domain.

A job takes a SparkSession and the input table directory, and returns its result as a DataFrame. Jobs
that write output also take `output_dir` and publish a new version under `<output_dir>/<job name>`. A job
that needs a saved training set or model builds it first if that directory has none. Keyword-only
parameters are exposed as command-line options.

A `.sql` file next to a job is an independent specification of the same result; see `specifications`.
"""
