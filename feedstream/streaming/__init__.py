"""Long-running, checkpointed jobs of the feed.

Each ``start_*`` function starts one or more named streaming queries whose
state and positions live under a checkpoint folder, so a stopped job resumes
where it left off.  Outputs written from ``foreachBatch`` go, per attempt at
a micro-batch, into a new sub-folder; nothing is overwritten.  A replayed batch
lands the same rows again, and readers count each record once.
"""

from feedstream.streaming.runner import await_all, trigger_options

__all__ = ["await_all", "trigger_options"]
