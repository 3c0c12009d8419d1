"""Batch jobs that read a directory of input tables, write any outputs and return their result.

Every job is called as ``job(spark, data_dir)``. Jobs that write output take an ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``. Scoring jobs take a ``model``: either a model name in
``model_bundles`` or the path to a model directory.
"""
