"""Idempotent pipeline steps that write the bronze, quarantine, silver, history and gold tables."""
