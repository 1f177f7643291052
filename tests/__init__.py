"""Tests for the callsift library."""
