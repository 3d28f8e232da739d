"""Signals derived from predictions: calibrated intervals, opportunity labels and their audits."""
