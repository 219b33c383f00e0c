"""salesmart: a PySpark sales warehouse.

Raw shop exports are typed and validated (``plans.clean``), shaped into a star
schema with type 2 history (``plans.model``), summarised into marts
(``plans.marts``) and analysed further (``plans.analytics``,
``plans.recommend``).  Interaction events are handled as Structured Streaming
jobs (``streaming``).  General building blocks that know no sales column names
live in ``operators``, ``functions`` and ``sources``.
"""

__all__ = ["session"]
