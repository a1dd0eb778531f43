"""Tests for the corpus operators. All texts, numbers, addresses and keys are synthetic."""
