"""Geospatial ride jobs: geofencing, grid binning, distances, headings and routes."""
