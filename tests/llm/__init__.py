"""Tests for the text operators. All texts, addresses and conversations in them are synthetic."""
