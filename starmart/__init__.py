"""starmart: a Spark-native star-schema warehouse and analytics library for film and
television catalogue data.

Raw title, people, credit, episode and rating tables become dimensions, weighted
bridges and facts; audits check their keys and rules; analytics answer
questions on participation, careers, genres, collaboration and ratings. Every
operator is a function from DataFrames to a DataFrame, so Catalyst plans the
whole job and a cluster runs it.
"""

from starmart.session import build_session, ensure_checkpoint_dir, work_root

__all__ = ["build_session", "ensure_checkpoint_dir", "work_root"]
