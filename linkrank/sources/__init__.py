"""Readers and writers for dump lines, stored graphs, listings and rankings."""
