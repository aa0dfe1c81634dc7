"""Acquisition cost, funnel and cohort analytics for a therapist directory, on Apache Spark."""
