"""Per-customer features, and the scaling and projection steps that turn them into feature vectors.

A *points* DataFrame has a unique ``customer_id`` and a ``vector`` of finite doubles.
"""
