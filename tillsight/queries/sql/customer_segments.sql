SELECT mobile_number, total_spent, segment FROM segmented_buyers
