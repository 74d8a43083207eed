"""Replay logged requests of all types in time order, evaluating each against all earlier effects."""
