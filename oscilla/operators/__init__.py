"""DataFrame -> DataFrame building blocks. Every operator handles all series
of its input in one plan; series are identified by key columns, never by a
loop of jobs."""
