"""Marketplace order and carrier scan analytics: fraud detection, packing and the effect of delivery on ratings."""
