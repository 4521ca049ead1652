SELECT unnest(['cod', 'credit_card', 'e_wallet', 'bank_transfer'])
