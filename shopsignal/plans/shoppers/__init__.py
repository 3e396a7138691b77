"""Shopper behavior analytics: sessions, carts, funnels, audiences and ML models."""
