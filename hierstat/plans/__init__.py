"""Shared plans: model specifications, moments, fitted models and global order."""
