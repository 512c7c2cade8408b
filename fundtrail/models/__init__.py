"""Trainable models: the graph network, the classifiers and self-training."""
