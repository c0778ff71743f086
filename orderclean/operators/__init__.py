"""Audits, reconciliations, repairs and scorecards as DataFrame functions."""
