"""Utilities for corpus operators: arrays, tokenisation, scratch tables and duplicate keys."""
