"""Detect and redact PII with candidate generators and boosted trees, using only Spark expressions."""

from tallyhouse.llm.pii.detector import SpanModel, fit, redact
from tallyhouse.llm.pii.examples import synthetic_examples

__all__ = ["SpanModel", "fit", "redact", "synthetic_examples"]
