"""Analytical operators: pure functions from DataFrames to a DataFrame.

``facts`` cleans and aggregates the inputs, ``pricing`` builds the pricing
dashboard, ``workspace`` the ad-aware product workspace, ``advertising`` the
ad signals, ``history`` the all-history reports, ``optimization`` the price
plan tables and ``quality`` the input checks.
"""
