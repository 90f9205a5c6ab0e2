"""Tests for the corpus operators. All texts, turns and labels are synthetic."""
