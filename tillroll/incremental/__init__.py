"""Tables that are updated incrementally with each batch, without a full recompute."""
