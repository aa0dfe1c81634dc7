"""Text corpus preparation for language model training: cleaning, deduplication, counting, packing and sharding.

Each module implements one DataFrame transformation. ``jobs`` applies them to a directory of tables.
"""

from funnelwright.session import register_pickle_by_value

register_pickle_by_value(__name__)
