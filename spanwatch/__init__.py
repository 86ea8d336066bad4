"""Forecast movable bridge openings from the AIS messages of nearby ship traffic."""
