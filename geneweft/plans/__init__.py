"""Jobs, grouped by domain. Each module exposes up to three API levels:

* DataFrame transformations, which contain the logic;
* ``write_*(spark, paths...)`` entry points, which read dumps and publish results;
* queries ``name(spark, data_dir)``, which run on a release directory and return the result. If an
  entry point exists, the query runs it with a scratch output directory and returns that output.
"""
