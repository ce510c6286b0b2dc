"""Binary classifiers over ``array<double>`` features: fitting, scoring and saving."""
