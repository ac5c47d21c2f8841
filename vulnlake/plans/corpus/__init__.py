"""Jobs that build, balance and split labelled code datasets for training."""
