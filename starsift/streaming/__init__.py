"""Streaming jobs that process files as they arrive in a folder.

Each job reads the files added since its last run with the same ``output``, updates its tables there
and returns their contents. Given a ``TriggerConfig`` with an interval, it keeps running instead.
Offsets and state are checkpointed alongside the tables, and all writes are idempotent, so a job can
be stopped at any time. Late rows are never dropped.

Each file in ``sql`` defines, in DuckDB SQL, the expected final result of the job of the same name.
"""
