"""Audience analytics: identity resolution, reach, overlap and sampling."""
