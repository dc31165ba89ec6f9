"""Tests for the gainboard library."""
