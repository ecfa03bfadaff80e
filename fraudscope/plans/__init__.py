"""Whole jobs: each reads the input tables under a folder, runs the operators and writes its outputs."""
