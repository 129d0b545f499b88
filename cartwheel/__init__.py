"""cartwheel: e-commerce behaviour analytics and recommendation on Spark.

Batch and streaming jobs over an interaction lake, a product catalog and
serving logs: behaviour features, candidate generation, a factorisation
machine network for scoring, evaluation, and service monitoring. Every job is a
DataFrame plan; see ``cartwheel.plans`` for the runnable jobs.
"""
