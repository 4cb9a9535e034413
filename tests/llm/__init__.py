"""Tests for the text operators. All texts, chat turns, addresses and numbers in them are synthetic."""
