"""Structured Streaming jobs: a live medal tally, a deduplicating document merge and the intake of awards.

The jobs read a folder that receives new Parquet files and keep their running
state in Spark's state store (checkpointed, so a restart resumes exactly
where the last committed micro-batch ended). Tally and merge upsert the changed rows into
a Parquet table after each micro-batch; the intake appends each award once. Every id already seen is remembered, so
nothing is dropped for being late; the aggregation state is keyed by the
output's own keys. For large state, configure
``spark.sql.streaming.stateStore.providerClass`` with the RocksDB provider.
"""
