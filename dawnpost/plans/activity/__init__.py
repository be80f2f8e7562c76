"""Time-tracking queries."""
