"""Legitimate and algorithmically generated (DGA) domain names: dataset, features, profiles, classifiers, clusters."""
