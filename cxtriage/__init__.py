"""cxtriage: chest-radiograph triage analytics on Apache Spark.

The package turns the raw tables of an imaging triage service (intake
messages, stored images, model outputs, the prediction store, the patient
registry and request logs) into the answers a reading room needs: who to
see next, which cases are high risk, a patient's history and how the
caseload breaks down.  Everything is a DataFrame transform, so the same
code runs in batch and in Structured Streaming.

Layout:
    sources    readers for tables, files and the intake stream
    functions  Column expressions (label decoding, times, names, headers)
    operators  DataFrame -> DataFrame building blocks
    plans      ready-made jobs of (spark, data_dir) -> DataFrame
    streaming  Structured Streaming jobs with checkpoints and sinks
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
