"""Machine learning models: isolation forests, boosted trees and account segmentation."""
