SELECT unnest(['pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned'])
