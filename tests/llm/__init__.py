"""Tests for the corpus operators. All text, credentials and personal data in them are synthetic."""
