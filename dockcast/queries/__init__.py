"""Preconfigured entry points for the jobs and reports, each a function of ``(spark, data_dir)``.

``data_dir`` contains one Parquet file or folder per input table. Queries that publish output write it to the
session's scratch folder; call the job in ``dockcast.plans`` directly to choose the location. Each ``*_sql`` module
reproduces its sibling module's exact results in plain DuckDB SQL, and the tests compare the two.
"""
