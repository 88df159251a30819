"""Heater current models at the window, craft and fleet level."""
