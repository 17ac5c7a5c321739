"""Detect and redact personally identifiable information (PII) using only Spark SQL expressions.

High-recall patterns generate candidate spans, which may overlap (`candidates`). Gradient-boosted trees score each
span by its format and context keywords (`boosting`, `cues`). A threshold per PII type, calibrated on held-out
examples, selects the spans to redact (`detector`). `examples` generates synthetic labelled texts for users
without their own training data.
"""
