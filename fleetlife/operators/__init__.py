"""Operators: plain DataFrame functions grouped by stage of the fleet workflow."""
