"""Readers and writers for landed input, the skill dictionary, the store and scratch space."""
