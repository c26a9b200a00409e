"""Revenue, courier pay and profit calculations for the delivery business."""
