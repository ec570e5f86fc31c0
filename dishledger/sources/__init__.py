"""Readers for the bonus system, the order system and the delivery service."""
