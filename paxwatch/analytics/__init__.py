"""Analyses of traffic, routes, alerts and alert rules."""
