FROM versioned_purchases
