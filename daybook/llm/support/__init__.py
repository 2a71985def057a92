"""Shared utilities for corpus operators: task execution, flat arrays, tiling of skewed groups and file I/O."""
