"""Aggregate a full table into the few rows needed to draw a chart."""
