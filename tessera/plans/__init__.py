"""Named jobs: each reads tables from a folder and returns one result DataFrame.

Every job function has the signature ``job(spark, tables_dir, ...)``.  Jobs
that must also write (exports, snapshots, streams) take an output folder; when
none is given they write under a fresh folder in ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""
