"""Tire telemetry analytics: tread wear, pressure and driving behavior."""
