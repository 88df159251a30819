"""Resample irregular telemetry into one row of 88 features per craft and 15-minute bin."""
