"""Test the general-purpose operators against in-memory reference implementations."""
