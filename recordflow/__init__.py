"""recordflow: cleanse, map and migrate schemaless company records with Spark.

Records arrive as ``(source_key, record_offset, attrs map<string,string>)`` rows
whose columns differ per source. The library repairs and normalizes their text,
maps each source's columns onto one fixed target schema through an editable
mapping registry, delivers the result in resumable batch or streaming jobs,
and keeps an error ledger plus progress reports over what happened.

Every operator is a function from DataFrames to DataFrames; the jobs in
:mod:`recordflow.jobs` wire them to stored tables.
"""

__version__ = "0.1.0"
