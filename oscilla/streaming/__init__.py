"""Structured Streaming jobs.

Every job reads its source with a declared schema, keeps progress in a
checkpoint, and writes through ``foreachBatch`` into tables that are
versioned or partitioned by micro-batch id, so a replayed batch rewrites
exactly what it wrote before and a restart neither loses nor double counts.
No job drops data for lateness: late ticks and out-of-order files still
reach their bars.
"""
