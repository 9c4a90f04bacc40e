"""Tests for the corpus operators. All texts, names, numbers and credentials in them are synthetic."""
